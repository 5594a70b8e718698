-- Segment ids of readings with no metadata, with row counts.
SELECT report_id, count(*) AS n FROM traffic_readings r
WHERE NOT EXISTS (SELECT 1 FROM road_segments s WHERE s.report_id = r.report_id)
GROUP BY report_id
