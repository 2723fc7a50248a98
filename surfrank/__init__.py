"""surfrank: rank the pages of a wiki dump with the damped random-surfer model on Spark.

The package turns raw dump lines into a validated link graph, iterates page ranks
until they settle, and writes an ordered ranking together with graph statistics,
a convergence trace and saved rank state that a stopped run can resume from.

Layout:
    functions/  column expressions (wikitext patterns, entity decoding, text formats)
    sources/    readers and writers for dump lines, rank state and ranking text
    operators/  table-level operators (extraction, graph, ranking, ordering, sketches)
    plans/      named jobs over a folder of tables, one function per job
    streaming/  Structured Streaming jobs over the dump and the revision feed
"""

__version__ = "0.1.0"
