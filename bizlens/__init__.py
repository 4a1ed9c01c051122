"""bizlens: business analytics jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- declared schemas and readers for the raw tables.
* ``functions`` -- column-expression helpers and small numeric routines
  (distribution tails, hashing) applied to aggregated results.
* ``operators`` -- reusable DataFrame operators (rolling frames, ranks,
  quantiles, Kaplan-Meier, neighbour search, ...).
* ``plans``     -- the analytics jobs, one module per business domain.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
