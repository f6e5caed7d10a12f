SELECT * FROM {modelled_days}
