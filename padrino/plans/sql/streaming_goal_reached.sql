SELECT * FROM ${time_to_goal}
