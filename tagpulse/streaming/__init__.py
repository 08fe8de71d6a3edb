"""Incremental versions of the reports that follow newly landed files.

Every query reads a folder as a Structured Streaming file source and keeps
its progress in a checkpoint folder, so it can be stopped and restarted any
number of times: a restart resumes from the first unprocessed file.

Two sink styles are used:

* a plain file sink (exactly once through its own commit log) when each key
  is emitted once, as for the daily keyword set;
* ``foreachBatch`` writing the batch's partial aggregate tagged with its
  batch id, when counts grow over time.  A replayed batch writes the same
  rows again, so readers drop identical rows before summing; nothing is ever
  deleted or rewritten.
"""
