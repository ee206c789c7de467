"""Jobs as functions of a session and a folder of tables, and their reference SQL."""
