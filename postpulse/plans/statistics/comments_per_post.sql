SELECT post_id, comments FROM ($post_counts)
