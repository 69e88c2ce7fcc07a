"""The jobs. Each public function of the form ``name(spark, base)`` reads the
tables it needs from folder ``base`` and returns its result DataFrame; the
``*_from`` variants take DataFrames so jobs compose without re-reading."""
