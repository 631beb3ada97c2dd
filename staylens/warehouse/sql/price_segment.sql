-- An expression: the segment of "price".
CASE WHEN price < 1000 THEN 'Budget (<R1000)' WHEN price <= 2000 THEN 'Mid-Range (R1000-2000)'
     WHEN price <= 3500 THEN 'Premium (R2000-3500)' ELSE 'Luxury (>R3500)' END
