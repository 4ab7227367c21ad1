"""tarifflow: motor-insurance frequency/severity pricing as Spark jobs.

The package cleans policy and claim extracts, builds feature marts, fits and
scores Poisson/Gamma GLMs and boosted trees, explains and compares them, and
prices whole portfolios or streams of quote requests.  Every step is a
DataFrame transformation so the work partitions across a cluster.
"""

__version__ = "0.1.0"
