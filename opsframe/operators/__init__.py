"""Table operators: functions from DataFrames (and rule tables) to DataFrames."""
