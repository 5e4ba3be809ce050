"""roadflow: road-camera traffic analytics on Spark.

Vehicle sightings ("passages") from roadside checkpoints ("monitors"), a
registry of installed cameras, a raw message stream and a table of analysis
tasks are turned into health reports, rankings, speed profiles, journeys,
samples and sliding-window speeds with the DataFrame, SQL and Structured
Streaming APIs.

Layout:

* ``sources``   reading and typing the input tables and the message stream
* ``functions`` column expressions shared by the analyses
* ``operators`` the analyses, as functions from DataFrames to DataFrames
* ``sinks``     fixed-schema result tables and the shared writer
* ``plans``     runnable jobs that read a warehouse folder and run analyses
* ``streaming`` Structured Streaming jobs over the passage message stream
"""

__version__ = "0.1.0"
