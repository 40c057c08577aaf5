SELECT * EXCLUDE (is_return, reported_return) FROM {loss_returns} WHERE is_return = 1
