SELECT metric, value::VARCHAR AS value FROM {score_band_counts} UNPIVOT (value FOR metric IN (COLUMNS(*)))
