"""Table operators: lazy DataFrame -> DataFrame steps with column names as arguments."""
