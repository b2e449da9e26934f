FROM ${merged_sales}
