"""fleetflow: device-position telemetry on Spark.

Devices send JSON position readings to an event hub; a relay copies every hub
event to the message topic ``device``; a loader splits each message into JSON
objects, reads four typed fields with a first-failure default rule and keeps
one row per device in a versioned device table. Every step is a
``DataFrame -> DataFrame`` function, so the same code serves batch backfills
and restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
