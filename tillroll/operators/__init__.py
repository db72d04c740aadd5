"""DataFrame-to-DataFrame steps of the rollup, each a lazy Catalyst plan.

* ``validate``  -- line validity, typed customers and sales, rejected lines with reasons
* ``customers`` -- states per line, last-line-wins resolution, moves, dated history, spellings
* ``enrich``    -- UTC time, calendar parts, the sale-to-state join
* ``rollup``    -- time levels, per-grain totals and the five-grain rollup
* ``report``    -- report keys and lines, text order, header, writing and reading part files
* ``ordering``  -- global line numbers and next-row lookups without single-task windows
* ``quality``   -- per-delivery counts, manifest reconciliation, repeats, late lines
* ``insights``  -- per-customer totals, rankings, calendar order and estimates
* ``timeline``  -- customer states over time, changes to the rollup, sales by state when sold
* ``mending``   -- rejected lines whose meaning is plain, and what they add
* ``outlook``   -- returning customers and sales forecasts
"""
