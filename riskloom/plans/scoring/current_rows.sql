FROM {live_rows} WHERE is_newest
