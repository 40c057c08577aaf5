"""Job entry points. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that publish outputs also take `output_dir`. If it is omitted, they write to a new directory in shared storage. To
overwrite or resume earlier outputs, pass the same directory again.
"""
