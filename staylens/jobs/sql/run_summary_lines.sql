SELECT unnest([1, 2, 3, 4, 5, 6]) AS line_no, unnest([
    'ETL Pipeline completed on 2024-10-01 06:00:00',
    'Total listings processed: ' || format('{:,}', count(*)),
    'Average price: ' || coalesce('R' || format('{:,}', round_even(avg(price), 0)::HUGEINT), 'n/a'),
    'Average occupancy: ' || coalesce(format('{:.1f}%', round_even(avg(occupancy_rate) * 10, 0) / 10), 'n/a'),
    'Average investment score: ' || coalesce(format('{:.1f}', round_even(avg(investment_score) * 10, 0) / 10), 'n/a'),
    'Top neighborhood: ' || coalesce(
        (SELECT translate(neighbourhood_name, E'\r\n', '  ') FROM {top_neighbourhoods} WHERE position = 1), 'n/a')
]) AS line
FROM {scored_listings}
