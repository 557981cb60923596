SELECT post_id, (('0x' || left(md5('s' || post_id), 8))::BIGINT % 100)::INT AS bucket,
       if(bucket < 80, 'train', 'test') AS split
FROM posts
