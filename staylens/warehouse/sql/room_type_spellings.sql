SELECT room_type, count(*) AS count, {room_category} AS category FROM listings GROUP BY room_type
