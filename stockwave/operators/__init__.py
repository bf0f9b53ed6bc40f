"""Analytics over the warehouse and retweet tables, as lazy DataFrame functions."""
