"""A small hand-made trace whose answers can be checked by eye.

Machine 1 is removed twice, machine 2 has a tied repeated ADD, machine 3 changes
capacity and machine 4 has none. Tasks include two simultaneous evictions on an
interval boundary, a task evicted twice, a task failing twice, NULL requests, a
job never placed and an eviction with no class or machine. Usage has two
adjacent CPU peaks and a memory peak whose CPU is NULL. All values are made up.
"""

MACHINE_EVENTS = """
0,1,0,pA,0.5,0.5
0,2,0,pA,0.25,0.25
0,2,0,pA,0.25,0.25
0,3,0,pB,1,1
0,4,0,pB,,
100,1,1,pA,0.5,0.5
200,1,0,pA,0.5,0.5
300,1,1,pA,0.5,0.5
400,3,2,pB,0.5,1
"""

JOB_EVENTS = """
0,,6000000001,0,uA,0,jA,lA
10,,6000000001,1,uA,0,jA,lA
0,,2,0,uB,1,jB,lB
0,,3,0,uB,2,jC,lB
0,1,4,0,uC,,jD,lD
"""

TASK_EVENTS = """
0,,6000000001,0,,0,uA,0,0,0.125,0.25,0,0
10,,6000000001,0,1,1,uA,0,0,0.125,0.25,0,0
300,,6000000001,0,1,2,uA,0,0,0.125,0.25,0,0
300,,6000000001,1,1,2,uA,0,0,0.25,0.125,0,0
700,,6000000001,0,2,2,uA,0,0,0.125,0.25,0,0
900,,6000000001,0,3,4,uA,0,0,0.125,0.25,0,0
20,,2,0,2,1,uB,1,9,0.5,0.5,0,1
100,,2,0,2,3,uB,1,9,0.5,0.5,0,1
200,,2,0,2,3,uB,1,9,,,,1
450,,2,0,2,4,uB,1,9,0.5,0.5,0,1
0,,3,0,,0,uB,2,2,0.25,0.25,0,0
9223372036854775807,1,4,0,,2,uC,,1,,,,
"""

TASK_USAGE = """
0,300,6000000001,0,1,0.5,0.125,,,,,,,,,,,,,
300,600,6000000001,1,1,0.5,0.0625,,,,,,,,,,,,,
600,700,6000000001,0,2,0.125,0.125,,,,,,,,,,,,,
800,900,6000000001,0,3,0.0625,0.25,,,,,,,,,,,,,
0,300,2,0,2,0.25,0.375,,,,,,,,,,,,,
300,450,2,0,2,,0.5,,,,,,,,,,,,,
"""


def tables(spark):
    from helpers import table_from_csv

    return {
        "machine_events": table_from_csv(spark, "machine_events", MACHINE_EVENTS),
        "job_events": table_from_csv(spark, "job_events", JOB_EVENTS),
        "task_events": table_from_csv(spark, "task_events", TASK_EVENTS),
        "task_usage": table_from_csv(spark, "task_usage", TASK_USAGE),
    }
