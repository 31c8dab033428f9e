SELECT * FROM ${first_dropoff_per_driver}
