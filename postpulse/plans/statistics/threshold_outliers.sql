SELECT post_id, likes AS value FROM ($post_counts) WHERE likes >= 4
