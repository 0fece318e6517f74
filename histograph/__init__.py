"""histograph: per-channel pixel histograms and graph connected components on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions:

* ``histograph.functions``  - Column expressions (strict integer parsing, packed bin
  keys, output line layouts).
* ``histograph.sources``    - readers for raw pixel and adjacency text, typed-table
  loaders and writers (text, CSV, catalog tables, round snapshots).
* ``histograph.operators``  - histogram operators (unpivot, count, merge, sketches)
  and graph operators (messages, joins, label propagation, Pregel, converged
  connected components by contraction, breadth-first hop distances).
* ``histograph.plans``      - end-to-end jobs and reports that read whole tables.
* ``histograph.streaming``  - Structured Streaming versions of the histogram and
  component jobs.
"""

__version__ = "0.1.0"
