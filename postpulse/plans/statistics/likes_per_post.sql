SELECT post_id, likes FROM ($post_counts)
