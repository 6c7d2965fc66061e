SELECT * FROM feed_trips
