"""Patient journey analytics across consecutive stays.

A placeholder patient ID can cause heavy data skew, so these jobs avoid sorting or collecting a
patient's raw rows in a single task. Most pre-aggregate to one row per patient and calendar day.
"""
