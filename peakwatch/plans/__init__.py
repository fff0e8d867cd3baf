"""Query plans: each public function takes (spark, data_dir) and returns a DataFrame.

A plan reads the landed tables of ``data_dir`` and composes operators into
one lazy Spark plan; Catalyst prunes columns and pushes filters to the scans.
"""
