-- Silver rows whose end time precedes their start time.
SELECT id, state, start_time, end_time, (epoch_us(start_time) - epoch_us(end_time)) / 60000000.0 AS minutes_before
FROM silver WHERE end_time < start_time
