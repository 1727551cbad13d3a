"""Published queries. Each is a function of ``(spark, root)``, where ``root`` is the
folder holding the message tables, plus optional keyword parameters."""
