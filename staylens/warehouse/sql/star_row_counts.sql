SELECT fact_rows, dim_neighborhoods, dim_property_types, dim_grades FROM {warehouse_row_counts}
