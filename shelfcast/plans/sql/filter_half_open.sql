FROM ${window_sales}
