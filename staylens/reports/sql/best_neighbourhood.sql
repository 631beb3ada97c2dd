SELECT max(neighbourhood_name) AS neighbourhood_name FROM {top_neighbourhoods} WHERE position = 1
