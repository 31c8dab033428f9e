"""padrino: a Spark-native engine for a driver referral programme.

An existing driver (the referrer) invites an applicant; when the applicant
completes enough valid drop-offs before a local-time deadline, either or both
earn a bonus.  The package rebuilds the programme's three daily batch jobs --
enrol, refresh and pay -- as DataFrame operators, plus the analytics,
validation and streaming views a data team runs around them.

Layout
------
``sources``    declared schemas, Parquet/JDBC readers, versioned snapshot stores
``functions``  column expressions shared by operators (normalisation, zones, JSON)
``operators``  DataFrame -> DataFrame building blocks of the jobs and reports
``plans``      runnable plans: (spark, base_dir, **params) -> DataFrame
``streaming``  Structured Streaming versions of the incremental views
"""

DEFAULT_AS_OF = "2025-09-26 06:30:00"
"""Default run clock (UTC): the daily run that follows the stored snapshot."""

__all__ = ["DEFAULT_AS_OF"]
