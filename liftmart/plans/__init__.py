"""End-to-end jobs over a table location.

Every public job here takes ``(spark, root)`` — a session and the location of
the raw tables — and returns a lazy DataFrame; jobs with side effects (writing
a mart, a report, a model) say so and return what they wrote.
"""
