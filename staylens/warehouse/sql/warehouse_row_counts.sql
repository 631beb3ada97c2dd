SELECT (SELECT count(*) FROM {clean_listings}) AS fact_rows,
       (SELECT count(*) FROM {neighbourhood_members}) AS dim_neighborhoods,
       (SELECT count(*) FROM {property_type_members}) AS dim_property_types,
       (SELECT count(*) FROM {investment_grades}) AS dim_grades,
       (SELECT count(*) FROM {vw_neighborhood_performance}) AS performance_rows,
       (SELECT count(*) FROM {vw_top_investments}) AS top_investment_rows,
       (SELECT count(*) FROM {vw_market_summary}) AS summary_rows,
       (SELECT count(*) FROM {vw_price_segments}) AS segment_rows
