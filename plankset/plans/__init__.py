"""Whole jobs over one archive folder. Every public function of ``(spark, root)`` reads the tables
under ``root`` and returns a DataFrame; functions that also save files take an output folder."""
