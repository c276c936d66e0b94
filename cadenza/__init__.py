"""cadenza: Spark jobs for song, chord-progression and lyrics collections.

The package is organised by layer:

* ``functions`` -- Column expressions (tokenizers, music theory, match keys, hashes).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``sources``   -- table loading, CSV/JSON sinks with commit-after-success.
* ``plans``     -- whole jobs over a directory of tables, one function per job.
* ``streaming`` -- the stateless jobs run as Structured Streaming queries.
"""

__version__ = "0.1.0"
