SELECT 'stg_' || dataset AS table_name, row_count, 1 AS finished_in_attempt FROM {staging_figures}
UNION ALL
SELECT unnest(['dim_neighbourhood', 'dim_property_type', 'dim_investment_grade', 'fact_listings']),
       unnest([count(DISTINCT neighbourhood_cleansed), count(DISTINCT room_type), 4, count(*)]), 2
FROM {clean_listings}
