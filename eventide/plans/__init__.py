"""Ready-made jobs built from the operators, one module per business area.

Each job is a function from typed DataFrames to a DataFrame; each ``*_job`` function
takes ``(spark, base_dir)``, reads the raw logs below ``base_dir``, writes the job's
outputs below the session's work folder and returns the result table.
"""
