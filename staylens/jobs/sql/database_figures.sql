SELECT 'stg_' || dataset AS table_name, row_count, listing_count, max_listing_id, price_sum FROM {staging_figures}
