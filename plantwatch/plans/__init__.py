"""Jobs over a folder of captured tables.

Each public function takes a Spark session and the folder holding the tables
(``sensor_messages``, ``event_lines``, ``packed_messages``, ``alert_rules``,
``rule_edits``) and returns the result as a DataFrame, in the columns users of
the result rely on.
"""
