"""Jobs: each public function of (spark, base folder) reads the tables it needs and
returns the job's result as a DataFrame; helpers take DataFrames."""
