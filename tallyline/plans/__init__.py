"""The jobs.  Each is a function ``(spark, tables_dir, **params) -> DataFrame``.

* ``reports``       -- filtered counts and year-aligned series, with text report writers
* ``files``         -- the same reports over delimited files given by path
* ``names``         -- published first-name counts: validation, versions, rankings, estimates
* ``name_clusters`` -- spellings linked by folding or one edit, as connected components
* ``incidents``     -- agency reports of bias-motivated incidents
* ``catalog``       -- the product taxonomy
* ``series``        -- yearly crime and poverty series and economic indicators
* ``landing``       -- raw lines of landed CSV files in both dialects
* ``panel``         -- one wide row per jurisdiction and year
* ``common``        -- derived inputs several jobs share

Each module also holds SQL of the same results (constants ending in
``_SQL``) used to check the jobs against another engine.
"""
