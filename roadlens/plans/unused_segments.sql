-- Segment ids that no reading refers to.
SELECT DISTINCT report_id FROM road_segments s
WHERE NOT EXISTS (SELECT 1 FROM traffic_readings r WHERE r.report_id = s.report_id)
