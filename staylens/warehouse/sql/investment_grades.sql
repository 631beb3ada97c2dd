SELECT * FROM (
    VALUES (1, 'Excellent', 80, 100, 'Strong Buy - High ROI potential'),
           (2, 'Good', 60, 79, 'Buy - Solid investment'),
           (3, 'Fair', 40, 59, 'Consider - Review details'),
           (4, 'Poor', 0, 39, 'Avoid - Low potential')
) grades (grade_id, grade_name, score_min, score_max, recommendation)
