"""Structured Streaming versions of the sales jobs.

Every job reads its source as a file stream (any micro-batch split), keeps its
progress in a checkpoint folder and runs with ``trigger(availableNow=True)``:
it processes everything present, then stops; rerunning with the same
checkpoint resumes where it stopped and never processes a file twice.
"""
