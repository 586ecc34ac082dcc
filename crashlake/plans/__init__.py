"""Jobs over the accident tables. Each job takes a session and a data folder and returns a
DataFrame; jobs that must persist tables write them under the session's shared folder."""
