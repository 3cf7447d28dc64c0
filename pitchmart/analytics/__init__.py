"""Reports on teams, players and stadiums.

Each report is a function of DataFrames. Its parameters are named after the inputs in :mod:`pitchmart.warehouse.star`,
so it can run against either a persisted warehouse or an archive.
"""
