"""Traffic, delay and timetable reports."""
