-- An expression: the category of "room_type".
CASE WHEN room_type ILIKE '%entire%' THEN 'Entire Home' WHEN room_type ILIKE '%private%' THEN 'Private Room'
     WHEN room_type ILIKE '%shared%' THEN 'Shared Room' WHEN room_type IS NOT NULL THEN 'Other' END
