SELECT (received_at::DATE - day)::INT AS days_late, count(*) AS n_updates,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM ${usable_updates} GROUP BY 1
