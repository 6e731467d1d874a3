"""Synthetic exports, small enough to verify by hand, for which the three funnels produce different results."""

KPI_LINES = [
    "c1,10.0,60.0",
    "c2,50.0,20.0",
    "c3,30.0,10.0",
    "c4,9.5,50.0",
    "c5,52.0,5.0",
    "c6,70.0,70.0",
    "c7,20.0,30.0",
]
EVENT_LINES = [
    "c2,A,2014-12-01 05:36:54,5",
    "c2,A,2014-12-01 05:36:55,5",
    "c2,A,2014-12-05 12:00:00,5",
    "c2,A,2014-12-15 05:36:55,15",
    "c3,A,2014-12-15 05:36:56,15",
    "c1,A,2014-12-06 09:00:00,30",
    "c4,B,2014-12-07 09:00:00,32",
    "c5,B,2014-12-08 09:00:00,5",
    "c3,C,2014-12-09 09:00:00,99",
    "c6,D,2014-12-10 09:00:00,5",
    "c9,A,2014-12-11 09:00:00,5",
    "c3,A,2014-12-16 00:00:00,32",
]

# Expected report output for the standard bands and time window.
SLAB_SUMMARY = ["1,10.0 - 50.0,4,110.0,10.0,50.0,27.5"]
FUNNEL_BY_TIME = ["A,2,1,0,0", "B,0,0,0,1", "C,0,0,0,0"]
FUNNEL_BY_DAY = ["A,3,2,1,0", "C,0,0,0,0"]
UNIQUE_FUNNEL = ["A,1,1,1,0", "B,1,0,0,1", "C,0,0,0,0"]
