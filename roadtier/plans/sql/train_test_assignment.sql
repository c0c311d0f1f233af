-- Keyed 80/20 split: md5('42:' || id), first eight hex digits, modulo 100.
SELECT id, CASE WHEN CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM training
