SELECT unnest([dataset || '_parquet', 'stg_' || dataset] || if(dataset = 'listings', ['listings_csv'], [])) AS output,
       * EXCLUDE (dataset, max_listing_id)
FROM {staging_figures}
