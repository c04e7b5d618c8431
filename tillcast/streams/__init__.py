"""Stream jobs. Each resumes from its checkpoint, losing and repeating nothing.

Tills send receipts days late and no job here may drop a row for that, so there are no watermarks.
A state store could then never let go of a key. Jobs that keep a table current therefore use that
table as their state: a micro-batch is aggregated and merged into the weeks that it touches.
"""
