"""Learner mastery, page funnels and regional traffic from quiz and page-view logs.

The analytics are plain ``DataFrame -> DataFrame`` functions of Spark's built-in
expressions (``learnpulse.operators``), so the same code serves landed tables
and live streams (``learnpulse.streaming``). ``learnpulse.plans`` holds the named
jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
