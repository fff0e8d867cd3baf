"""Structured Streaming jobs that keep staged tables current as landed rows arrive.

Both jobs share one pattern (:mod:`peakwatch.streaming.monthly`).  Each
micro-batch is first written to a store under its batch id (overwriting that
batch's folder, so a replayed batch after a restart is never counted twice),
partitioned by the month its rows count for; then only the months the batch
touched are recomputed and replaced.  The stream's checkpoint records
progress, so a restart resumes with the next unprocessed files.  When the
stream has drained, months that hold rows of changed runs or stations are
recomputed as well.
"""
