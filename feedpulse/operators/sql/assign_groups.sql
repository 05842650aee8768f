-- Salted split of profiles into five groups: first eight hex digits of
-- md5('exp_2024' || user_id) as an unsigned integer, modulo 5.
SELECT user_id,
       CAST(CAST('0x' || substr(md5('exp_2024' || CAST(user_id AS VARCHAR)), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS exp_group
FROM user_profiles
