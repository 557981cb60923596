SELECT post_id, user_id, likes, comments, engagement FROM ($post_counts)
