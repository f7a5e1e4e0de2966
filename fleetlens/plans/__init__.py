"""End-to-end jobs.

Every public function in this package is a job. It takes a SparkSession and ``data_dir``, the
directory of input tables, and returns its result as a DataFrame. Many jobs also accept:

``out_dir``
    Output directory for the job's tables, exports and streaming checkpoint. Pass the same
    directory again to resume or extend a run. By default each run gets a new directory in the
    shared scratch space.

``raw_dir``
    Directory of raw input files. By default the job restores them from ``data_dir``.
"""
