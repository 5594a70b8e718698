-- Readings that counted at least one vehicle.
SELECT * FROM traffic_readings WHERE vehicle_count > 0
