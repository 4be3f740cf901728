"""Named billing reports and jobs.

Each query function takes ``(spark, root)``, where ``root`` is a landing
folder (see ``adledger.sources.landed``), and returns a DataFrame without
running it. Job functions that write results take output paths as well.
"""
