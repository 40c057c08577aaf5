SELECT
    user_id,
    unnest(['age_band', 'province', 'channel_preference']) AS feature,
    unnest([age_band, province, channel_preference]) AS value
FROM user_accounts
