"""Teaching analyses: programs, courses, lecturers and timetabling."""
